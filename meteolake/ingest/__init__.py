"""Weather ingestion: geocoding location names, polling, timestamping documents and merging them into staging."""
