SELECT CAST(row_number() OVER (ORDER BY approved ASC NULLS LAST, requested_at DESC NULLS FIRST, id) AS INTEGER) AS pos,
       id, email, approved,
       CASE WHEN requested_at IS NULL THEN ''
            WHEN microsecond(requested_at) % 1000000 = 0 THEN strftime(requested_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(requested_at, '%Y-%m-%d %H:%M:%S.%f') END AS requested_at,
       CASE WHEN approved_at IS NULL THEN ''
            WHEN microsecond(approved_at) % 1000000 = 0 THEN strftime(approved_at, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(approved_at, '%Y-%m-%d %H:%M:%S.%f') END AS approved_at,
       CASE WHEN last_login IS NULL THEN ''
            WHEN microsecond(last_login) % 1000000 = 0 THEN strftime(last_login, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(last_login, '%Y-%m-%d %H:%M:%S.%f') END AS last_login
FROM staff_users
