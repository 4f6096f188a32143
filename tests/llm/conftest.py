"""Disable Hypothesis deadlines, since the first example also incurs the cost of loading Arrow's kernels."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "unhurried", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("unhurried")
