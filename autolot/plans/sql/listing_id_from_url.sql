-- Listing id of each archived URL: the last path segment when all digits.
SELECT url,
       CASE WHEN regexp_matches(regexp_extract(rtrim(url, '/'), '[^/]*$'), '^[0-9]+$')
            THEN regexp_extract(rtrim(url, '/'), '[^/]*$') END AS listing_id
FROM (SELECT DISTINCT url FROM page_archive)
