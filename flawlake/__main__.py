"""CLI entry point for ``python -m flawlake`` and ``spark-submit``."""

from flawlake.cli import main

raise SystemExit(main())
