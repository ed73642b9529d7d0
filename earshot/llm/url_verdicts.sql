-- The verdict on every page by brute force, in DuckDB: each rule is tried on each URL.
WITH urls AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        lower(regexp_extract(coalesce(url, ''), '://([^#]*)', 1)) AS address
    FROM pages
),
sites (verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
by_site AS (
    SELECT page_id, site || prefix AS rule, verdict
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
),
host_words (word) AS (
    SELECT unnest([
        'ads', 'adserver', 'adult', 'bets', 'betting', 'casino', 'escort', 'phishing', 'pills',
        'poker', 'porn', 'spam', 'tracker', 'viagra', 'warez', 'xxx'
    ])
),
patterns (pattern, expression) AS (
    VALUES ('/wp-login.php^', '/wp-login\.php([^a-z0-9]|$)'), ('/wp-admin/', '/wp-admin/'),
        ('^add-to-cart=', '(^|[^a-z0-9])add-to-cart='), ('^phpsessid=', '(^|[^a-z0-9])phpsessid='),
        ('.exe|', '\.exe$')
),
by_pattern AS (
    SELECT page_id, pattern
    FROM (
        SELECT page_id, '^' || word || '^' AS pattern
        FROM urls JOIN host_words ON list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
        UNION ALL
        SELECT page_id, pattern FROM urls JOIN patterns ON regexp_matches(address, expression)
    )
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict,
    if(rule IS NULL, pattern, NULL) AS pattern
FROM urls LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
