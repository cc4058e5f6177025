"""CLI entry point for ``python -m trialmill`` and ``spark-submit``."""

from trialmill.cli import main

if __name__ == "__main__":
    main()
