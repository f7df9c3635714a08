"""Two published collector runs and their published results.

Track 1 was stored in the older six-field format; track 2 carries speed,
landmark distance and orbit phase.  Expected values are those printed by
the original collector and streaming job.
"""

# (track_id, seq, timestamp, latitude, longitude, velocity_km_s, distance_to_paris_km, orbit_phase)
GOLDEN_TRACKS = [
    (1, 1, 1766320531, 47.6153, -60.4797, 0.0, None, None),
    (1, 2, 1766320547, 47.19, -59.1003, 7.1298, None, None),
    (1, 3, 1766320555, 46.9774, -58.44, 6.9128, None, None),
    (1, 4, 1766320561, 46.8288, -57.9893, 6.3365, None, None),
    (1, 5, 1766320566, 46.6782, -57.5411, 7.6062, None, None),
    (1, 6, 1766320571, 46.5396, -57.1361, 6.9127, None, None),
    (1, 7, 1766320577, 46.3854, -56.693, 6.3374, None, None),
    (2, 1, 1766321926, -15.3681, 6.4226, 0.0, 7152.78, "UNKNOWN"),
    (2, 2, 1766321931, -15.6155, 6.6177, 6.9104, 7181.36, "DESCENDING"),
    (2, 3, 1766321938, -15.9368, 6.8722, 6.4175, 7218.55, "DESCENDING"),
    (2, 4, 1766321943, -16.2085, 7.0882, 7.6037, 7250.06, "DESCENDING"),
    (2, 5, 1766321949, -16.4798, 7.3049, 6.3349, 7281.58, "DESCENDING"),
    (2, 6, 1766321957, -16.874, 7.6212, 6.9107, 7327.49, "DESCENDING"),
    (2, 7, 1766321962, -17.1446, 7.8396, 7.6017, 7359.08, "DESCENDING"),
    (2, 8, 1766321968, -17.4395, 8.0786, 6.9104, 7393.57, "DESCENDING"),
    (2, 9, 1766321974, -17.7096, 8.2984, 6.3353, 7425.22, "DESCENDING"),
]

# Minute windows of the tracks above, on 2025-12-21 (UTC):
# (start "HH:MM", data_points, avg_lat, avg_lon, avg_vel, max_vel, min_vel, stddev)
GOLDEN_WINDOWS = [
    ("12:35", 3, 47.2609, -59.34, 4.6809, 7.1298, 0.0, 4.0552),
    ("12:36", 4, 46.608, -57.3399, 6.7982, 7.6062, 6.3365, 0.6032),
    ("12:58", 3, -15.6401, 6.6375, 4.4426, 6.9104, 0.0, 3.8553),
    ("12:59", 6, -16.976, 7.7052, 6.9495, 7.6037, 6.3349, 0.5677),
]

# The sample landed record in the older six-field format.
SIX_FIELD_RECORD = (
    '{"latitude": 47.6153, "longitude": -60.4797, "timestamp": 1766320531, '
    '"fetch_time": "2025-12-21T13:35:30.588242", "altitude_km": 408.0, "velocity_km_s": 0.0}'
)
