"""CLI entry point. Run ``python -m barloom`` or pass this file to ``spark-submit``."""

from barloom.cli import main

if __name__ == "__main__":
    main()
