-- DuckDB's levenshtein counts bytes, so it only preselects; the edit is then checked by position.
WITH RECURSIVE people AS (
    SELECT patient_id, gender, age,
           translate(patient_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
               AS plain
    FROM (${dim_patients})
    WHERE patient_id IS NOT NULL AND age BETWEEN 1 AND 120 AND length(plain) >= 6
), matches AS (
    SELECT longer.patient_id AS one, shorter.patient_id AS other
    FROM people AS longer JOIN people AS shorter USING (gender)
    WHERE abs(longer.age - shorter.age) <= 1
        AND length(longer.plain) - length(shorter.plain) IN (0, 1)
        AND CASE WHEN levenshtein(longer.plain, shorter.plain) <= 4 THEN list_bool_or([
            left(longer.plain, place) || substr(longer.plain, place + 2) IN (
                shorter.plain, left(shorter.plain, place) || substr(shorter.plain, place + 2)
            )
            FOR place IN range(length(longer.plain))
        ]) END
), connected AS (
    SELECT patient_id, patient_id AS reached FROM people
    UNION
    SELECT patient_id, other
    FROM connected JOIN (FROM matches UNION SELECT other, one FROM matches) ON one = reached
)
SELECT patient_id, min(reached) AS master_patient_id, count(*) AS group_size
FROM connected
GROUP BY patient_id
HAVING count(*) > 1
