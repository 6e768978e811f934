-- needs:
SELECT client_id, city FROM client_catalog
