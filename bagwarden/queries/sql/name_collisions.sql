-- DuckDB lower-cases letter by letter, so the two rules that go beyond that are applied first.
WITH folded AS (
    SELECT DISTINCT bucket, name, nfc_normalize(name) AS composed,
           lower(regexp_replace(replace(composed, 'İ', 'i' || chr(775)),
                                '(\pL[\pM''.:]*)Σ([\pM''.:]*([^\pL\pM''.:]|$))', '\1ς\2', 'g')) AS folded_name
    FROM bucket_objects)
SELECT bucket, name, folded_name, count(*) OVER alike AS names,
       if(count(DISTINCT composed) OVER alike = 1, 'unicode', 'case') AS cause
FROM folded
WINDOW alike AS (PARTITION BY bucket, folded_name)
QUALIFY names > 1
