"""PySpark customer analytics jobs for an online course shop."""

from learnscope.session import build_session
from learnscope.sources.shop import Shop

__all__ = ["Shop", "build_session"]
__version__ = "0.1.0"
