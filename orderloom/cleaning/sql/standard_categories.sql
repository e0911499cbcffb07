-- The catalog's standard category names.
SELECT unnest([
    'electronics', 'home_appliances', 'furniture', 'sports_leisure', 'toys', 'beauty_health',
    'fashion_clothing', 'books', 'auto_parts', 'garden_tools', 'pet_supplies',
    'computers_accessories', 'watches_gifts', 'baby', 'stationery'
]) AS standard_name
