"""Entry point for running the corpus CLI with ``python -m holdfast.llm`` or ``spark-submit``."""

import sys

from holdfast.llm.cli import main

sys.exit(main())
