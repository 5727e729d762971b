import os
from pathlib import Path

import pytest

from resultframe.llm import (
    rows,
    search,
    token_counts,
)
