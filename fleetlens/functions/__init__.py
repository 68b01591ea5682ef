"""Column helpers shared by every operator (all JVM-side expressions)."""

from fleetlens.functions.columns import (
    clip, all_numbers, r2, rnd, safe_div, hms_to_seconds, lenient_double, driver_key, is_number,
    fixed_id, fixed, signed_fixed, correlation,
)
