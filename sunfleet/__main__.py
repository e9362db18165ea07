import sys

from sunfleet.cli import main

sys.exit(main())
