SELECT * FROM city_statistics(readings)
