SELECT country, coalesce(admin_level, 'unknown') AS admin_level, coalesce(who_region, 'OTHER') AS who_region
FROM places WHERE country NOT IN (SELECT country FROM aggregate_names)
