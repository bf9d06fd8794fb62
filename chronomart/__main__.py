from chronomart.cli import main

raise SystemExit(main())
