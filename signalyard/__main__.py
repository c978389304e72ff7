from signalyard.cli import main

raise SystemExit(main())
