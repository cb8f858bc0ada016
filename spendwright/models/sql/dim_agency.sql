-- needs: staged
SELECT md5(agency_name || '|' || sub_agency_name || '|' || concat(office_code)) AS agency_key, *
FROM (
    SELECT source.awarding_agency_name AS agency_name,
        source.awarding_sub_agency_name AS sub_agency_name,
        source.awarding_office_code AS office_code,
        max(source.awarding_office_name) AS office_name
    FROM staged GROUP BY ALL)
