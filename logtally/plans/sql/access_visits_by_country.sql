-- Visits and addresses by the country last reported for the address.
WITH {lines},
{events},
located AS (
    SELECT address AS ip, arg_max(country, (ts, partition, "offset")) AS country
    FROM events WHERE reason IS NULL AND names_country AND address IS NOT NULL GROUP BY address
),
visits AS (SELECT ip, count(*) AS n FROM lines WHERE reason_count IS NULL GROUP BY ip)
SELECT coalesce(country, 'ALIEN') AS country, sum(n)::BIGINT AS visits, count(*) AS addresses
FROM visits LEFT JOIN located USING (ip) GROUP BY ALL
