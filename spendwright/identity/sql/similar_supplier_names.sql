-- needs: staged
WITH names AS (
    SELECT supplier_name AS name, sum(obligation_amount) AS net FROM staged GROUP BY 1
), cores AS (
    SELECT *, regexp_extract_all(replace(replace(name, ',', ''), '.', ''), '[^ ]+') AS words,
        words[-1] IN ('CORPORATION', 'CORP', 'INC', 'LLC', 'COMPANY', 'CO', 'LIMITED', 'LTD')
            AS has_form,
        array_to_string(if(has_form, words[:-2], words), ' ') AS core
    FROM names
), shortened AS (
    SELECT name, net, core, place, left(core, place - 1) || substr(core, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(core))) AS place FROM cores)
    WHERE length(core) >= 8
), pairs AS (
    SELECT a.name AS one, b.name AS other, a.core != b.core AS differ, a.net + b.net AS net
    FROM shortened a JOIN shortened b USING (place, rest)
    UNION
    SELECT a.name, b.name, true, a.net + b.net
    FROM shortened a JOIN cores b ON a.rest = b.core WHERE length(b.core) >= 8
)
SELECT DISTINCT least(one, other) AS name_a, greatest(one, other) AS name_b,
    differ::INTEGER AS distance, net::DECIMAL(28, 2) AS combined_obligation
FROM pairs WHERE one != other
