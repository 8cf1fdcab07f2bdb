SELECT page,
       CASE WHEN regexp_matches(page, '[,"\r\n]') THEN '"' || replace(page, '"', '""') || '"' ELSE page END
           || string_agg(concat(',', views), '' ORDER BY t) AS line_text
FROM listed_days
GROUP BY page
