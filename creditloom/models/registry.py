"""Model registry that tracks saved model versions and which one is active."""

import logging
from collections.abc import Callable
from datetime import date
from creditloom.models.targets import Target
from creditloom.sources import files
from creditloom.sources.output import OutputFolder

log = logging.getLogger(__name__)


class NoModelError(LookupError):
    """Raised when scoring is requested before a model has been activated."""
