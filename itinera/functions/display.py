"""Format stored values for reports. Each function takes and returns SQL, so catalog views can use it too."""


def place_label(place: str) -> str:
    """Format a (cidade, estado, pais) struct as `city - state - country`. Null parts are empty; separators are kept."""
    return f"array_join(array({place}.cidade, {place}.estado, {place}.pais), ' - ', '')"


def optional_place_label(place: str) -> str:
    """Format a place like `place_label`, but return null if the struct itself is null."""
    return f"IF({place} IS NULL, NULL, {place_label(place)})"


def status_label(status: str) -> str:
    """Format a status as `REALIZADA` for a completed trip and `NÃO REALIZADA` otherwise."""
    return f"IF({status} = 'REALIZADA', 'REALIZADA', 'NÃO REALIZADA')"


def yes_no_label(flag: str) -> str:
    """Format a boolean as `SIM` for true and `NÃO` for false or null."""
    return f"IF({flag}, 'SIM', 'NÃO')"


def date_label(date: str) -> str:
    """Format a date as dd/mm/yyyy."""
    return f"date_format({date}, 'dd/MM/yyyy')"


def timestamp_label(timestamp: str, twelve_hour: bool = False) -> str:
    """Format a wall-clock timestamp as dd/mm/yyyy hh:mm:ss. The twelve-hour format has no AM/PM marker.

    `date_format` would convert through the session time zone and shift times that fall in a daylight-saving gap.
    """
    hour = f"(hour({timestamp}) + 11) % 12 + 1" if twelve_hour else f"hour({timestamp})"
    time_parts = (
        f"lpad(string({part}), 2, '0')"
        for part in (hour, f"minute({timestamp})", f"second({timestamp})")
    )
    return f"concat({date_label(f'date({timestamp})')}, ' ', concat_ws(':', {', '.join(time_parts)}))"
