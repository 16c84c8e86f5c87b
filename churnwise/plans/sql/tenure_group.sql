SELECT customer_id, tenure,
       CASE WHEN tenure > -1 AND tenure <= 12 THEN '0-12'
            WHEN tenure > 12 AND tenure <= 24 THEN '13-24'
            WHEN tenure > 24 AND tenure <= 48 THEN '25-48'
            WHEN tenure > 48 AND tenure <= 1000 THEN '49+' END AS tenure_group
FROM subscribers
