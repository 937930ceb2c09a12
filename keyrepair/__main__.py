import sys

from keyrepair.cli import main

sys.exit(main())
