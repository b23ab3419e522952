SELECT player_id, registered_at, platform_registered_on AS platform_registered_on_id, birth_year,
       marketing_opt_in, account_status, last_login_at, _loaded_at AS loaded_at,
       nullif(upper(trim(country_code, ' ')), '') AS country_code,
       replace(lower(trim(acquisition_channel, ' ')), ' ', '_') AS acquisition_channel,
       nullif(trim(acquisition_campaign_id, ' '), '') AS acquisition_campaign_id,
       lower(trim(email, ' ')) AS email_address
FROM raw_players
