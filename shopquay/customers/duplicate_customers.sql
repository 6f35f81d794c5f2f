-- The customers who match an earlier one by phone and name.
-- levenshtein() counts bytes, so each pair's code points are first renamed to single bytes.
WITH people AS (
    SELECT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone,
           regexp_extract_all(lower(name), '[^ \t\r\n]') AS letters
    FROM ecommerce
    QUALIFY length(phone) >= 7 AND count(*) OVER (PARTITION BY phone) <= 50 AND len(letters) > 0
), pairs AS (
    SELECT later.id, earlier.id AS earlier_id, later.letters AS a, earlier.letters AS b,
           list_distinct(a || b) AS alphabet
    FROM people AS later
    JOIN people AS earlier ON earlier.phone = later.phone AND earlier.id < later.id
), compared AS (
    SELECT id, earlier_id,
           levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN b], '')) AS edits
    FROM pairs
)
SELECT id, min(earlier_id) AS duplicate_of, arg_min(edits, earlier_id)::INT AS name_distance
FROM compared
WHERE edits <= 2
GROUP BY id
