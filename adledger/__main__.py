"""Job entry point: run ``python -m adledger --help``, or pass this file to ``spark-submit``."""

import logging
import sys

from adledger.cli import main

logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
logging.getLogger("adledger").setLevel(logging.INFO)
sys.exit(main())
