"""CLI entry point for ``python -m cashloom`` and spark-submit."""

from cashloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
