WITH identified AS (
    SELECT
        day, first_touch,
        unnest(['cookie', 'user', 'person']) AS counting,
        unnest([cookie, user_key, person_key]) AS who
    FROM saas LEFT JOIN saas_people
        ON kind = if(login <> '', 'login', 'cookie') AND identity = if(login <> '', login, cookie)
),
members AS (
    SELECT
        counting,
        coalesce(make_timestamp(min(first_touch))::DATE, min(day)) AS joined,
        list(DISTINCT date_trunc('week', day)::DATE) AS weeks
    FROM identified WHERE who IS NOT NULL GROUP BY counting, who
),
chances AS (
    SELECT *, date_trunc('week', joined)::DATE + 7 * week_offset AS week
    FROM members, spans, (SELECT unnest([1, 2, 3, 4]) AS week_offset)
    WHERE dataset = 'saas_export' AND joined BETWEEN first_day AND last_day
)
SELECT
    counting, week_offset,
    count(*) FILTER (week <= last_day) AS eligible,
    count(*) FILTER (week IN weeks) AS active,
    active / nullif(eligible, 0) AS retention
FROM chances GROUP BY counting, week_offset
