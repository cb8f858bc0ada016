-- needs: staged
WITH RECURSIVE uses AS (
    SELECT DISTINCT supplier_name, unnest([parent_uei, source.recipient_uei]) AS uei FROM staged
), reached(origin, supplier_name) AS (
    SELECT supplier_name, supplier_name FROM uses
    UNION
    SELECT origin, other.supplier_name
    FROM reached JOIN uses USING (supplier_name) JOIN uses other USING (uei)
), members AS (
    SELECT supplier_name, min(origin) AS cluster_name FROM reached GROUP BY 1
), sizes AS (
    SELECT cluster_name, count(DISTINCT supplier_name) AS cluster_suppliers,
        count(DISTINCT uei) AS cluster_ueis
    FROM members JOIN uses USING (supplier_name) GROUP BY 1
), spend AS (
    SELECT cluster_name, sum(obligation_amount)::DECIMAL(28, 2) AS cluster_obligation
    FROM members JOIN staged USING (supplier_name) GROUP BY 1
)
SELECT * FROM members JOIN sizes USING (cluster_name) JOIN spend USING (cluster_name)
