SELECT *
FROM (VALUES ('3.1. Pasture', 'Pastagem'),
             ('3.2.1.2. Sugar cane', 'Cana'),
             ('3.2.1.1. Soybean', 'Soja'),
             ('3.2.2.1. Coffee', 'Café'),
             ('3.2.2.2. Citrus', 'Citrus'),
             ('3.3. Forest Plantation', 'Silvicultura'),
             ('3.4. Mosaic of Uses', 'Mosaico de Usos')) AS farm (name, label)
