"""Validation of required settings before a job starts."""

from __future__ import annotations

from collections.abc import Sequence


class MissingSettingsError(ValueError):
    """Raised when required settings are missing. Lists them all so they can be fixed at once."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"missing settings: {', '.join(names)}")
        self.names = list(names)


def require_settings(**settings: object) -> None:
    """Raise ``MissingSettingsError`` if any of the settings is None or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise MissingSettingsError(missing)
