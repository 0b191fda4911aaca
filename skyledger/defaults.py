"""Environment-based defaults for job options, which a scheduler can set once for all its commands."""

import os
from datetime import date

DAY_ENV_VAR = "SKYLEDGER_DAY"
USER_ENV_VAR = "SKYLEDGER_USER_NAME"
COUNTRY_ENV_VAR = "SKYLEDGER_COUNTRY"


def get_run_date() -> date:
    """Return the run date from the environment, defaulting to today's local date."""
    date_override = os.environ.get(DAY_ENV_VAR)
    return date.fromisoformat(date_override) if date_override else date.today()


def get_required_option(value: str | None, env_var: str) -> str:
    """Return `value`, falling back to the environment variable. Raise ValueError if neither is set."""
    if value is None and env_var not in os.environ:
        raise ValueError(f"Give the option or set {env_var}")
    return os.environ[env_var] if value is None else value
