"""Entry point for ``python -m assaymill`` and for ``spark-submit``."""

from assaymill.cli import main

if __name__ == "__main__":
    main()
