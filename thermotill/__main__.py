"""``python -m thermotill``: run the batch, stream or geohash job."""

import sys

from thermotill.plans.jobs import main

if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
