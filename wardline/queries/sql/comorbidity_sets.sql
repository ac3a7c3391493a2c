WITH RECURSIVE held AS (
    SELECT DISTINCT patient_id, icd10_category AS category
    FROM bronze_diagnoses
    WHERE patient_id IS NOT NULL AND icd10_category <> ''
), shared AS (
    SELECT *, count(DISTINCT patient_id) OVER () AS n,
           count(*) OVER (PARTITION BY category) / n AS category_share
    FROM held
), subsets AS (
    SELECT patient_id, n, [category] AS members, category_share AS by_chance FROM shared
    UNION ALL
    SELECT patient_id, subsets.n, list_append(members, category), by_chance * category_share
    FROM subsets JOIN shared USING (patient_id)
    WHERE category > members[-1] AND len(members) < 4
)
SELECT members[1] AS category_1, members[2] AS category_2,
       members[3] AS category_3, members[4] AS category_4,
       count(*) AS patients, count(*) / n AS support, count(*) / n / min(by_chance) AS lift
FROM subsets
WHERE len(members) > 1
GROUP BY members, n
HAVING count(*) >= 2 AND count(*) * 500 >= n
