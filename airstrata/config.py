"""Input and output path configuration for each environment."""

from configparser import ConfigParser
from dataclasses import dataclass, replace

ENVIRONMENTS = ("DEV", "STG", "PRD")
DEFAULT_ENVIRONMENT = "DEV"

# Maps each settings file key to the JobPaths field it overrides.
SETTING_KEYS = {
    "devices_info_path": "catalog_csv",
    "sensor_data_path": "landing",
    "output_path_bronze": "bronze",
    "output_path_silver": "silver",
    "output_path_gold": "gold",
}


@dataclass(frozen=True)
class JobPaths:
    """Input and output locations for one environment, as any path or URI Spark can access."""

    catalog_csv: str
    landing: str
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "JobPaths":
        """Return the default directory layout under ``root``."""
        return cls(
            catalog_csv=f"{root}/catalog/devices.csv",
            landing=f"{root}/landing",
            bronze=f"{root}/bronze",
            silver=f"{root}/silver",
            gold=f"{root}/gold",
        )


def resolve_job_paths(
    environment: str, base: str, settings_file: str | None = None
) -> JobPaths:
    """Resolve the paths for DEV, STG or PRD, falling back to DEV for any other name.

    Each environment has its own directory under ``base``, so a test run never overwrites
    production output. The environment's section of an INI ``settings_file`` can override any path.
    """
    name = environment if environment in ENVIRONMENTS else DEFAULT_ENVIRONMENT
    defaults = JobPaths.under(f"{base.rstrip('/')}/{name.lower()}")
    return (
        replace(defaults, **_load_path_overrides(settings_file, name))
        if settings_file
        else defaults
    )


def _load_path_overrides(settings_file: str, section: str) -> dict[str, str]:
    settings = ConfigParser(interpolation=None)
    with open(settings_file, encoding="utf-8") as file:
        settings.read_file(file)
    overrides = dict(settings.items(section))
    if unknown := overrides.keys() - SETTING_KEYS.keys():
        raise ValueError(
            f"Unknown keys in [{section}] of {settings_file}: {sorted(unknown)}"
        )
    return {SETTING_KEYS[key]: path.rstrip("/") for key, path in overrides.items()}
