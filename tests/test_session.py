"""The scale settings apply to a running session."""

from __future__ import annotations

from screenmart.session import apply_scale_settings, scale_settings


def test_scale_settings_apply_and_keep_adaptive_execution_on(spark):
    wanted = scale_settings(4000)
    previous = {k: spark.conf.get(k, None) for k in wanted}
    try:
        apply_scale_settings(spark, 4000)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4000"
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
