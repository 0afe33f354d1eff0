"""Trend and free-agent analytics on Spark for repeatedly captured ranking pages."""

from boardwatch.rules import BuzzRule, FreeAgentRule
from boardwatch.session import build_session

__all__ = ["BuzzRule", "FreeAgentRule", "build_session"]
