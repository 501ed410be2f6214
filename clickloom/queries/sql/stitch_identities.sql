SELECT
    *,
    count(*) FILTER (kind = 'login') OVER (PARTITION BY person_key) AS logins,
    count(*) FILTER (kind = 'cookie') OVER (PARTITION BY person_key) AS cookies
FROM saas_people
