"""Column expressions shared by batch and streaming operators."""

from trackstream.functions.geo import (
    EARTH_RADIUS_KM,
    PARIS,
    haversine_km,
    landmark_distance_km,
    unit_vector,
)
from trackstream.functions.labels import hemisphere_ew, hemisphere_ns, orbit_phase_label
from trackstream.functions.rounding import (
    exact_mean,
    exact_stddev_samp,
    round_half_away,
    round_half_even,
    scaled_units,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "PARIS",
    "exact_mean",
    "exact_stddev_samp",
    "haversine_km",
    "hemisphere_ew",
    "hemisphere_ns",
    "landmark_distance_km",
    "orbit_phase_label",
    "round_half_away",
    "round_half_even",
    "scaled_units",
    "unit_vector",
]
