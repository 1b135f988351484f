"""Entry point for ``python -m tilltape`` and ``spark-submit``."""

from tilltape.cli import main

if __name__ == "__main__":
    main()
