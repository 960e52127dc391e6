-- One nested record per country code found in the displaced population, internal displacement or applications.
WITH seen AS (
    SELECT country_of_asylum_iso AS code, country_of_asylum AS name, year, 'hosted' AS figure, total AS n FROM displaced_population
    UNION ALL
    SELECT country_of_origin_iso, country_of_origin, year, 'abroad', total FROM displaced_population
    UNION ALL
    SELECT country_of_origin_iso, country_of_origin, year, 'displaced_inside', total FROM idp_stocks
    UNION ALL
    SELECT country_of_asylum_iso, country_of_asylum, year, 'applied', applied FROM asylum_applications
), known AS (
    SELECT * FROM seen WHERE code IS NOT NULL AND year IS NOT NULL
), names AS (
    SELECT code, name FROM (SELECT code, name, count(*) AS n FROM known WHERE name IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, name) = 1
), yearly AS (
    SELECT code, year, CAST(sum(n) FILTER (figure = 'hosted') AS BIGINT) AS hosted,
           CAST(sum(n) FILTER (figure = 'abroad') AS BIGINT) AS abroad,
           CAST(sum(n) FILTER (figure = 'displaced_inside') AS BIGINT) AS displaced_inside,
           CAST(sum(n) FILTER (figure = 'applied') AS BIGINT) AS applied
    FROM known GROUP BY ALL
), years AS (
    SELECT code, list({'year': year, 'hosted': hosted, 'abroad': abroad, 'displaced_inside': displaced_inside,
                       'applied': applied} ORDER BY year) AS years
    FROM yearly GROUP BY code
), hosted AS (
    SELECT country_of_asylum_iso AS code, country_of_origin_iso AS partner, CAST(coalesce(sum(total), 0) AS BIGINT) AS people
    FROM (SELECT * FROM displaced_population WHERE year IS NOT NULL
          QUALIFY year = max(year) OVER (PARTITION BY country_of_asylum_iso))
    GROUP BY ALL
), abroad AS (
    SELECT country_of_origin_iso AS code, country_of_asylum_iso AS partner, CAST(coalesce(sum(total), 0) AS BIGINT) AS people
    FROM (SELECT * FROM displaced_population WHERE year IS NOT NULL
          QUALIFY year = max(year) OVER (PARTITION BY country_of_origin_iso))
    GROUP BY ALL
), origins AS (
    SELECT code, list({'country_iso': partner, 'people': people} ORDER BY people DESC, partner NULLS FIRST) AS origins
    FROM hosted GROUP BY code
), hosts AS (
    SELECT code, list({'country_iso': partner, 'people': people} ORDER BY people DESC, partner NULLS FIRST) AS hosts
    FROM abroad GROUP BY code
)
SELECT years.code AS country_iso, names.name, years.years, coalesce(origins.origins, []) AS origins, coalesce(hosts.hosts, []) AS hosts
FROM years LEFT JOIN names USING (code) LEFT JOIN origins USING (code) LEFT JOIN hosts USING (code)
