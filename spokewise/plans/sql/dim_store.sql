-- Store dimension with the store's salesperson key.
SELECT md5(CAST(s.businessentityid AS VARCHAR)) AS store_id, s.businessentityid AS nk_store, s.name,
       CASE WHEN sp.businessentityid IS NOT NULL THEN md5(CAST(sp.businessentityid AS VARCHAR)) END AS sales_person_id,
       s.demographics, s.modifieddate AS modified_date,
       TIMESTAMP '2026-01-02 07:00:00' AS created_at, TIMESTAMP '2026-01-02 07:00:00' AS updated_at
FROM store s LEFT JOIN salesperson sp ON s.salespersonid = sp.businessentityid
