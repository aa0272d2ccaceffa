"""Entry point for the CLI (``python -m mastwatch --help``) and for ``spark-submit``."""

from mastwatch.cli.main import main

if __name__ == "__main__":
    main()
