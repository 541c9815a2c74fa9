-- Each object with every bag, discovered or not, whose payload directory starts its name.
-- uses: objects
SELECT * EXCLUDE (i), left(name, i) AS bag
FROM (SELECT *, unnest(range(length(name))) AS i FROM objects)
WHERE substr(name, i + 1, 6) = '/data/'
