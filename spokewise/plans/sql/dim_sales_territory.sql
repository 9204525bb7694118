-- Sales-territory dimension with the build's audit time (2026-01-02 00:00 UTC in Jakarta).
SELECT md5(CAST(territoryid AS VARCHAR)) AS sales_teritory_id, territoryid AS nk_territory, name,
       countryregioncode AS country_region_code, "group", modifieddate AS modified_date,
       TIMESTAMP '2026-01-02 07:00:00' AS created_at, TIMESTAMP '2026-01-02 07:00:00' AS updated_at
FROM salesterritory
