from funnelworks.cli import main

raise SystemExit(main())
