WITH runs AS (
    SELECT portal, dataset_id, title, description, license_name, pub_date, min(fetched_at) AS valid_from,
        min(place) AS first_place, count(*) AS fetches
    FROM (
        SELECT *, row_number() OVER (PARTITION BY portal, dataset_id ORDER BY fetched_at, fetch_id) AS place,
            row_number() OVER (
                PARTITION BY portal, dataset_id, title, description, license_name, pub_date
                ORDER BY fetched_at, fetch_id) AS place_among_equals
        FROM @good_fetches
    )
    GROUP BY portal, dataset_id, title, description, license_name, pub_date, place - place_among_equals
)
SELECT portal, dataset_id, (row_number() OVER versions)::INTEGER AS version_no, title, description, license_name, pub_date,
    valid_from, lead(valid_from) OVER versions AS valid_to, fetches
FROM runs
WINDOW versions AS (PARTITION BY portal, dataset_id ORDER BY first_place)
