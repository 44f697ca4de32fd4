"""CLI entry point for ``python -m ebbmark`` and ``spark-submit``."""

from ebbmark.cli import main

raise SystemExit(main())
