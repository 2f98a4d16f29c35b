"""Validate and load engine settings from a configuration table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from authrisk.settings import NO_MODEL, Settings, Thresholds


def validate_configs(configs: DataFrame) -> DataFrame:
    """Add the error codes `threshold_fault` and `decay_fault` to hand-written engine settings; null means valid."""
    return configs.selectExpr(
        "*",
        """CASE WHEN score_threshold_mfa IS NULL OR score_threshold_block IS NULL THEN 'missing_threshold'
                WHEN NOT (score_threshold_mfa BETWEEN 0 AND 1 AND score_threshold_block BETWEEN 0 AND 1)
                    THEN 'threshold_out_of_range'
                WHEN score_threshold_mfa > score_threshold_block THEN 'thresholds_swapped'
           END AS threshold_fault""",
        """CASE WHEN decay_rate IS NULL OR tick_interval_sec IS NULL THEN 'missing_decay_setting'
                WHEN decay_rate NOT BETWEEN 0 AND 1 THEN 'rate_out_of_range'
                WHEN tick_interval_sec <= 0 THEN 'interval_not_positive'
           END AS decay_fault""",
    )


def settings_from_config(
    configs: DataFrame, config_id: str, defaults: Settings = Settings()
) -> Settings:
    """Return `defaults` with the model, thresholds and decay overridden by `config_id`, which must exist and be valid."""
    config = validate_configs(configs).where(col("config_id") == config_id).first()
    if config is None:
        raise ValueError(f"there is no configuration {config_id!r}")
    if error := config.threshold_fault or config.decay_fault:
        raise ValueError(f"the configuration {config_id!r} cannot be used: {error}")
    return replace(
        defaults,
        thresholds=Thresholds(config.score_threshold_mfa, config.score_threshold_block),
        model_id=config.model_id or NO_MODEL,
        decay_rate=config.decay_rate,
        tick_seconds=config.tick_interval_sec,
    )
