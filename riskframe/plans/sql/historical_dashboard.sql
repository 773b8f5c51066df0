SELECT 'decade' AS slice, decade::VARCHAR AS label, rank, launches, success_rate FROM rate_by_decade
UNION ALL
SELECT 'country', country_grouped, rank, launches, success_rate FROM rate_by_country
UNION ALL
SELECT 'family', rocket_family_grouped, rank, launches, success_rate FROM rate_by_family
UNION ALL
SELECT 'payload', payload_class, rank, launches, success_rate FROM rate_by_payload
