import sys

from arqueo.cli import main

sys.exit(main())
