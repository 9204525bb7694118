-- Customer dimension: optional store, territory and contact person.
SELECT md5(CAST(c.customerid AS VARCHAR)) AS customer_id, c.customerid AS nk_customer,
       CASE WHEN s.businessentityid IS NOT NULL THEN md5(CAST(s.businessentityid AS VARCHAR)) END AS store_id,
       CASE WHEN t.territoryid IS NOT NULL THEN md5(CAST(t.territoryid AS VARCHAR)) END AS sales_teritory_id,
       p.persontype AS person_type, p.namestyle AS name_style, p.title, p.firstname AS first_name,
       p.middlename AS middle_name, p.lastname AS last_name, p.suffix, p.emailpromotion AS email_promotion,
       p.additionalcontactinfo AS additional_contact_info, p.demographics, c.modifieddate AS modified_date,
       TIMESTAMP '2026-01-02 07:00:00' AS created_at, TIMESTAMP '2026-01-02 07:00:00' AS updated_at
FROM sales_customer c
LEFT JOIN store s ON c.storeid = s.businessentityid
LEFT JOIN salesterritory t ON c.territoryid = t.territoryid
LEFT JOIN person p ON c.personid = p.businessentityid
