-- Ten largest hosts per year by national applications.
WITH g AS (
    SELECT year, country_of_asylum_iso, SUM(applied) AS applied FROM asylum_applications
    WHERE year IS NOT NULL AND country_of_asylum_iso IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY applied DESC, country_of_asylum_iso ASC) AS rank
    FROM g WHERE applied IS NOT NULL
)
SELECT year, CAST(rank AS INTEGER) AS rank, country_of_asylum_iso, CAST(applied AS BIGINT) AS applied
FROM r WHERE rank <= 10
