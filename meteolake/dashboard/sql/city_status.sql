SELECT city_name, status FROM cards
