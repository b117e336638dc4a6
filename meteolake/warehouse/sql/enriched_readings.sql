SELECT * EXCLUDE (latitude, longitude, timezone_offset, main, description, icon),
    main AS weather_main, description AS weather_desc
FROM readings
