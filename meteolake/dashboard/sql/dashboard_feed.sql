SELECT * FROM feed(readings)
