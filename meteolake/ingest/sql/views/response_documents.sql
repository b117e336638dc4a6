SELECT *, body AS doc FROM weather_responses
