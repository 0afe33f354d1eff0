"""Run the CLI with ``python -m boardwatch`` or ``spark-submit``."""

from boardwatch.cli import main

if __name__ == "__main__":
    main()
