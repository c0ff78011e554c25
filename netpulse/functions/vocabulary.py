"""Default vocabulary of the device-status assistant. Every value here is a parameter default."""

from __future__ import annotations

# Status values that the reports count; anything else is "unlisted".
STATUSES = ("online", "offline", "standby")

# Words that mark a message as a device-status question (matched as substrings of the
# lower-cased message).
INTENT_KEYWORDS = ("status", "cek", "perangkat", "device")

# Device id and model term patterns, in Python regex syntax, applied to the lower-cased
# message; the first (leftmost) match is taken.
DEVICE_ID_PATTERN = r"[a-z]{2,5}\d{2,5}|[a-z]{3,5}-\w{3}-\d{3}"
MODEL_TERM_PATTERN = r"olt|router|server|switch|huawei|cisco|zte|samsung|dev \d+|model \w+"

INTENT_CHECK_STATUS = "check_device_status"
INTENT_UNKNOWN = "unknown"

# Closing tag of the model's reasoning block.
THINK_CLOSE = "</think>"
THINK_OPEN = "<think>"

DEFAULT_MODEL = "deepseek-r1:1.5b"
