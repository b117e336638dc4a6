from hypothesis import HealthCheck, settings

# Generate deterministic examples, and avoid timing failures when a Spark session puts the machine under load.
settings.register_profile(
    "steady",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")
