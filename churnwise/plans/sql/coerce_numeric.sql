SELECT customerID, TotalCharges,
       CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_charges
FROM subscriber_extract
